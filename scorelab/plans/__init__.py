"""Jobs over the scored tables.  Each job takes a session and the folder
holding the tables and returns its result as a DataFrame."""

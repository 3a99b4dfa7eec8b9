"""DataFrame -> DataFrame operators.  Column names are arguments, so one
operator serves every scored table."""

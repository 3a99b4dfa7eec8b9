"""scorelab: model-evaluation and explanation jobs on Spark DataFrames.

Given a scored table (features, the true outcome and a model's prediction),
scorelab cleans and encodes it, measures regression and classification
quality, describes error and score distributions, compares cohorts with
significance tests and fits linear and tree models to rank the features that
matter.  Every operator takes DataFrames and returns a DataFrame, so the work
stays inside Spark's optimizer and runs partitioned across the cluster.
"""

__version__ = "0.1.0"

"""Models trained on the filings, using DataFrames for feature engineering and Spark ML for fitting."""

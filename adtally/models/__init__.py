"""Statistical and machine learning models of click-through rates, fitted by Spark jobs."""

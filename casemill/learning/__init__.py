"""Models trained on historical cases. Training and inference run on Spark, with no leakage of future outcomes."""

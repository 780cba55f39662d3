"""Models fitted with Spark: predictions, recommendations, segments and refitted rules."""

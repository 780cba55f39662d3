"""Ad hoc extracts and spot checks for tracing a metric back to the raw tables."""

"""Reports on the funnel, sales, stages and engagements."""

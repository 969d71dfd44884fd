"""Traffic analytics: rankings, listings, audiences, breakdowns and estimates."""

"""Jobs that turn crawled pages and collected documents into training data."""

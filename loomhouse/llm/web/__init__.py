"""Convert crawled pages to documents: URL filtering and main content extraction."""

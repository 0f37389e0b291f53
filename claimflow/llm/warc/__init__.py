"""Read WARC (ISO 28500) web archives and resolve not-modified revisit records."""

"""Writers: keyed files and tables."""

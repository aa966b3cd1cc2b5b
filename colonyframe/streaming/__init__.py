"""The dataset build over a stream of arriving files."""

"""Data quality checks that detect source problems before they affect a mart or matrix."""

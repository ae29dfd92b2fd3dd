"""Reports on users, products and sites."""

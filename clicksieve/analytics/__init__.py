"""Reports on traffic, visitors, sessions and items."""

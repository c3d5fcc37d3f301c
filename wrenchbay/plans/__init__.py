"""Reports and jobs over the conformed shop tables."""

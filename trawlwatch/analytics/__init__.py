"""Reports and investigations over requests and scored sessions."""

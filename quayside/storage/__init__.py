"""File system access and atomic commits on plain directories."""

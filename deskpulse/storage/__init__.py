"""Storage for job results: output directories, incrementally updated tables, and shared scratch space."""

"""Statistical estimates from sketches and fitted models."""

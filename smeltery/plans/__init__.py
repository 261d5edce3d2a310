"""Silver and gold table definitions, expressed as DataFrame transformations."""

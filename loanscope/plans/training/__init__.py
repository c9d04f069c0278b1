"""Jobs that train, compare, save and promote models."""

"""Migration plans: the source catalog, target types, conforming, load order and string sizing."""

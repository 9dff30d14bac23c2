"""Health metric computations, expressed as lazy DataFrame transformations."""

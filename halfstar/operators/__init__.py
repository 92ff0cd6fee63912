"""Core analysis: DataFrame transformations and the models they fit.

Unless documented otherwise, operators expect valid ratings (see ``cleaning.filter_valid_ratings``)
and a catalog with parsed release years (see ``catalog.parse_release_year``).
"""

"""Schema-agnostic DataFrame operators: cleansing, modelling, keys, checks."""

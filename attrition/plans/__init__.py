"""Jobs: each reads the tables of a data folder and composes the operators."""

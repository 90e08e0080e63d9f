"""Plans: whole builds and queries composed from the operators."""

"""Column expressions: infobox lookups, text normalisation rules and date labels."""

"""Column expressions: missing-value tokens, lenient number and date parsing,
calendar periods and their text labels, JSON documents."""

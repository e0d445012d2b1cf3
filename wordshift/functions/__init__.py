"""Column expressions: tokenizers, word filters, file-name and date parsing, HTML extraction."""

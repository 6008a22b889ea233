"""Plans: compositions of operators over one corpus, and the stored reports."""

"""DataFrame-to-DataFrame operators: weighting, summarizing, ranking, audits, estimates."""

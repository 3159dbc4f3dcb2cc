"""DataFrame plans for the monthly report: extracts, shared inputs and results."""

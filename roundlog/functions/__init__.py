"""Column expressions shared by the operators: rounding, rates, labels and rules."""

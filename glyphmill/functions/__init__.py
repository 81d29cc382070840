"""Column expressions on tensors, probability vectors and labels."""

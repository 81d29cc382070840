"""Reading and writing images, predictions and models on shared storage."""

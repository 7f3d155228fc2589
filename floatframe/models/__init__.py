"""Models trained on Spark. Each module covers data preparation, training, prediction and evaluation."""

"""A small trainable speech recognizer: sound features, letter models, training on Spark."""

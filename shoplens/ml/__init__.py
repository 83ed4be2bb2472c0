"""Purchase prediction: session feature rows, a Spark ML pipeline, training and scoring."""

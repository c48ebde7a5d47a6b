"""Models trained on historical service data, as alternatives to the heuristics used in scoring."""

"""Query plans: warehouse builds, analyses, the semantic layer and data checks."""

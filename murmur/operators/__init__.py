"""DataFrame operators: profiles, samples, features, models, metrics, vectors."""

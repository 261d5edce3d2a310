"""ML models built on warehouse data. Training and scoring are distributed and use all rows."""

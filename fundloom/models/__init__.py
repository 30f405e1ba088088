"""Statistical models of schemes and investors."""

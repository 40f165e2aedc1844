"""The end-to-end recommender pipeline as a single restartable job."""

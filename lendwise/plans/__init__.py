"""Multi-step plans: warehouse builds and reruns, views, the scoring run."""

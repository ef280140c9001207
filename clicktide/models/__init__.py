"""Models trained on visitor behaviour. Each can be saved, loaded and applied to new views."""

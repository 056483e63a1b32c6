"""Fast approximations with known error bounds, based on sketches and samples."""

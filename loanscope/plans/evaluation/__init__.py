"""Jobs that evaluate model scores on loans with known outcomes."""

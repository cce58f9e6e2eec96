"""Column masks and their SQL forms: substitute, nullify, shift, Base64, digest, keyed tokens, free-text tags."""

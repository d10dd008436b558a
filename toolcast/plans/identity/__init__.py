"""Customer identity resolution and account-to-shop hierarchy resolution."""

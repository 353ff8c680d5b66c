"""The daily panel pipeline and its steps, from wide feeds or raw files to a published table."""

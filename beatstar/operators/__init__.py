"""DataFrame-to-DataFrame building blocks of the star-schema jobs and analyses."""

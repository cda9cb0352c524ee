"""Labour-market reports on skills, employers, volumes and pay."""

"""The dimensional warehouse: table definitions, builds, revision handling and views."""

CREATE TABLE IF NOT EXISTS `example-project.site.digest` (
    section STRING OPTIONS (description = "Which part of the digest the row belongs to"),
    label STRING,
    row_count INT64,
    amount FLOAT64
)
CLUSTER BY section

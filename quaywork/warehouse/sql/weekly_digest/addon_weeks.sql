# Add-ons by the week of the quote, with the mean number of days until cover starts.
SELECT
    "addons" AS section,
    FORMAT_DATE("%F", DATE_TRUNC(DATE(quoted_at), WEEK)) || " " || IFNULL(addon, "?") AS label,
    COUNT(*) AS row_count,
    AVG(DATE_DIFF(cover_start, DATE(quoted_at), DAY)) AS amount
FROM `example-project.site.policy_quotes`, UNNEST(addons) AS addon
GROUP BY label

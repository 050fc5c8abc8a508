SELECT id,
       CASE WHEN length(content) > 200 THEN substring(content, 1, 200) || '...' ELSE content END AS excerpt,
       strftime(created_at, '%B %d, %Y') AS date_text,
       strftime(created_at, '%B %d, %Y at %I:%M %p') AS detail_date,
       upper(substring(status, 1, 1)) || lower(substring(status, 2)) AS status_text,
       updated_at <> created_at AS edited,
       replace(content, chr(10), '<br>') AS body_html
FROM blog_posts

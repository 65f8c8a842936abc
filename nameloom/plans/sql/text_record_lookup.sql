-- The nodes with a URL or a for-sale notice.
-- uses: current_texts
SELECT address, node, bool_or(text_key = 'url') AS has_url, max(text_value) FILTER (text_key = 'url') AS url,
       bool_or(text_key = 'notice' AND text_value = 'for sale') AS for_sale
FROM current_texts
GROUP BY address, node
HAVING has_url OR for_sale

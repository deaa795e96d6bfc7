-- Each review without comments, scripts, styles and tags, and with its entities decoded once.
WITH uncommented AS (
    SELECT review_id, regexp_replace(coalesce(text, ''), '(?s)<!--.*?-->', '', 'g') AS text FROM review_files
), unscripted AS (
    SELECT review_id, regexp_replace(text, '(?is)<script.*?</script>|<style.*?</style>', '', 'g') AS text
    FROM uncommented
), untagged AS (
    SELECT review_id, regexp_replace(text, '</?[A-Za-z!][^>]*>', '', 'g') AS visible FROM unscripted
)
SELECT review_id,
    visible.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&apos;', '''')
        .replace('&#39;', '''').replace('&nbsp;', chr(160)).replace('&amp;', '&') AS text
FROM untagged

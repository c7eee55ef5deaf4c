-- Each archived session once.
SELECT DISTINCT * FROM session_archive

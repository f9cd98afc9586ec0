SELECT * FROM fct_pageviews

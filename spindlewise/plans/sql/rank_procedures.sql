SELECT * FROM ranked WHERE rank <= 3

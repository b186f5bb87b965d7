-- uses: complete_ticks
SELECT * FROM complete_ticks WHERE price > 0 AND quantity > 0

-- Uses: day_closes
SELECT bar_day, if(day_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY bar_day, side ORDER BY abs(day_return) DESC, ticker))::INT AS place,
       ticker, close, day_return
FROM day_closes
WHERE day_return != 0
QUALIFY place <= 10

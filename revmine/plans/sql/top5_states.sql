-- The five best states by mean stars of valid current reviews.
SELECT state, stars, rank FROM ({state_star_average}) WHERE rank <= 5

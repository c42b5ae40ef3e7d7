-- uses: monthly_arrest_rates of replayed_landing
SELECT * FROM monthly_arrest_rates_of_replayed_landing

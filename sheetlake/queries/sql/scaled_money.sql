-- uses: scaled_keys
SELECT ad_key.*, scale_factor, spend, cpo, revenue_gross, problem FROM scaled_keys
